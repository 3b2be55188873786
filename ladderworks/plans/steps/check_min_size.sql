SELECT object_key, octet_length(content) AS size_bytes, size_bytes >= 10 AS passed FROM snapshot_files
