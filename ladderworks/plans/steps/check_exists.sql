SELECT object_key, object_key IN (SELECT object_key FROM snapshot_files) AS passed FROM expected_snapshots
