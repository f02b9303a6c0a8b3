SELECT object_name, upload_id, count(*) OVER (PARTITION BY object_name) AS uploads,
       strlen(content) AS size_bytes, sha256(content) AS sha256
FROM snapshot_files
QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
