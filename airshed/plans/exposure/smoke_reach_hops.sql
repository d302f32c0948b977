-- A shortest path has fewer steps than its date has high counties, which ends the recursion.
-- uses: high_neighbours
with recursive steps as materialized (
    select *, count(distinct stcountyfp) over (partition by record_date) as counties
    from high_neighbours
), walks (stcountyfp, record_date, hops, source_stcountyfp) as (
    select stcountyfp, record_date, 0, stcountyfp from county_day_exposure where is_smoke
    union
    select neighbour_stcountyfp, record_date, hops + 1, source_stcountyfp
    from walks
    join steps using (stcountyfp, record_date)
    where hops < counties
)
select distinct on (stcountyfp, record_date) walks.*, pm25, pop
from walks
join county_day_exposure using (stcountyfp, record_date)
order by hops, source_stcountyfp
