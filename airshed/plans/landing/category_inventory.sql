with objects as (
    select *, string_split(object_key, '/')[3:] as parts, parts[1] as category,
        len(parts) = 2 and ends_with(object_key, '.csv') as is_csv
    from stored_objects
    where starts_with(object_key, 'input/AQ_DATA_UNZIP/')
)
select category,
    case when category like '%daily%' then 'daily' when category like '%hourly%' then 'hourly'
        else 'skipped' end as cadence,
    count(*) filter (not ends_with(object_key, '/')) as object_count,
    count(*) filter (is_csv) as csv_files,
    coalesce(sum(size_bytes) filter (is_csv), 0)::bigint as csv_bytes,
    max(modified_at) as last_modified
from objects
where category != ''
group by category
