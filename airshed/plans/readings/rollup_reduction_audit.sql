-- uses: county_rollups
with found as (
    select cadence, category, sum(rec_count)::bigint as rows_in, count(*) as rows_out
    from county_rollups
    group by all
), expected as (
    select distinct if(category like '%daily%', 'daily', 'hourly') as cadence, category
    from category_map
    where category like '%daily%' or category like '%hourly%'
)
select cadence, category, coalesce(rows_in, 0) as rows_in, coalesce(rows_out, 0) as rows_out,
    found.rows_in / found.rows_out as reduction
from found full join expected using (cadence, category)
