SELECT sample_id, "position", shard, type, match_id FROM sample_entries WHERE "position" < 2
