-- Every high county day is reached from its event's first one, which sorts before all others.
-- uses: high_neighbours
with recursive days as materialized (
    select *, record_date || stcountyfp as node from county_day_exposure where is_high
), links as materialized (
    select record_date || stcountyfp as node, record_date || neighbour_stcountyfp as other
    from high_neighbours
    union all
    select a.node, b.node
    from days a
    join days b on a.stcountyfp = b.stcountyfp and abs(a.record_date - b.record_date) = 1
), reach (node, origin) as (
    select node, node from days where node not in (select node from links where other < node)
    union
    select other, origin from reach join links using (node) where origin < other
)
select min(record_date) as first_date, event[11:] as first_county, max(record_date) as last_date,
    count(distinct stcountyfp) as counties, count(*) as county_days,
    count(*) filter (is_smoke) as smoke_days, max(pm25) as peak_pm25,
    list_sum([c.pop for c in list(distinct {'code': stcountyfp, 'pop': pop})])::bigint
        as exposed_pop,
    sum(pop)::bigint as person_days
from days
join (select node, min(origin) as event from reach group by all) using (node)
group by event
having smoke_days > 0
