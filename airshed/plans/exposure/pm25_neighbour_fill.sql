-- uses: pm25_county_day, county_adjacency
with measured as (
    select stcountyfp, record_date, 0 as fill_round, pm25, 0 as donors
    from pm25_county_day
    semi join county_shapes using (stcountyfp)
), first_ring as (
    from measured
    union all
    select neighbour_stcountyfp, v.record_date, 1, avg(v.pm25), count(*)::int
    from measured v
    join county_adjacency using (stcountyfp)
    anti join measured k on k.stcountyfp = neighbour_stcountyfp and k.record_date = v.record_date
    group by all
), second_ring as (
    from first_ring
    union all
    select neighbour_stcountyfp, v.record_date, 2, avg(v.pm25), count(*)::int
    from first_ring v
    join county_adjacency using (stcountyfp)
    anti join first_ring k on k.stcountyfp = neighbour_stcountyfp and k.record_date = v.record_date
    group by all
)
from second_ring
union all
select neighbour_stcountyfp, v.record_date, 3, avg(v.pm25), count(*)::int
from second_ring v
join county_adjacency using (stcountyfp)
anti join second_ring k on k.stcountyfp = neighbour_stcountyfp and k.record_date = v.record_date
group by all
