SELECT match_id, dataset, coalesce(row_count, 0) AS row_count
FROM (SELECT match_id, dataset FROM stored_manifests, dataset_tags) LEFT JOIN stored_counts USING (match_id, dataset)
