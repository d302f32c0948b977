-- The catalog's files that are not stored, with the publisher's reply if there is one.
select file_name, 'input/AQ_DATA/' || file_name as object_key, http_status, payload
from (select distinct file_name from file_catalog where file_name != '')
left join published_files using (file_name)
where 'input/AQ_DATA/' || file_name not in (select object_key from stored_objects)
