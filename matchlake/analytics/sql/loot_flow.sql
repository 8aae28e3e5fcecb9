WITH moves AS (
    SELECT *, list_distinct([z FOR z IN "character".zone IF z <> '']) AS places
    FROM mapped_events WHERE _T IN ('LogItemPickup', 'LogItemDrop')
)
SELECT map_name, "zone", item.category AS category, count(*) FILTER (WHERE _T = 'LogItemPickup') AS pickups,
       count(*) FILTER (WHERE _T = 'LogItemDrop') AS drops, pickups - drops AS net_taken,
       count(DISTINCT match_id) AS match_count
FROM (SELECT *, unnest(CASE WHEN len(places) > 0 THEN places ELSE [NULL] END) AS "zone" FROM moves) GROUP BY 1, 2, 3
