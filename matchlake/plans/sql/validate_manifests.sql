SELECT file_id, match_id, telemetry_url, reject_reason FROM labelled_manifests
