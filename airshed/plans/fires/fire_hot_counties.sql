-- uses: county_fires
with counties as (
    select state, stcountyfp, count(*) as fires, round(sum(acres), 2) as acres,
        first(fod_id order by acres desc, fod_id) as largest_fod_id
    from county_fires
    group by all
)
select *, (rank() over (order by acres desc))::int as national_rank,
    (rank() over (partition by state order by acres desc))::int as state_rank
from counties
