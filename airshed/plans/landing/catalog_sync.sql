-- uses: pending_downloads
select file_name, object_key, if(payload is null, 'no_reply', 'stored') as outcome, http_status,
    octet_length(payload) as size_bytes, sha256(payload) as sha256
from pending_downloads
