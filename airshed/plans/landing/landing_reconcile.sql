with listed as (
    select file_name, count(*) as listings from file_catalog group by all
), held as (
    select object_key[len('input/AQ_DATA/') + 1:] as file_name, size_bytes
    from stored_objects
    where starts_with(object_key, 'input/AQ_DATA/')
)
select distinct file_name, category, coalesce(listings, 0) as listings,
    case when size_bytes is null then 'pending' when listed.listings is null then 'withdrawn'
        else 'stored' end as status,
    size_bytes
from listed
full join held using (file_name)
left join category_map on starts_with(file_name, file_prefix)
where file_name != ''
