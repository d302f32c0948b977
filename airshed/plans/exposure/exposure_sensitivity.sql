-- uses: pm25_county_day, county_fires
with scenarios as (
    select *
    from (select distinct year(record_date)::int as year from pm25_county_day),
        unnest([12, 35, 55, 150]) t(threshold),
        unnest([1, 3, 7, 14]) w(window_days),
        unnest(['above_c', 'above_f']) s(fire_set)
), counties as (
    select s.*, stcountyfp, pop, count(distinct record_date) as days
    from pm25_county_day
    join county_fires using (stcountyfp)
    left join county_population using (stcountyfp)
    join scenarios s on s.year = year(record_date)
    where record_date - start_date between 0 and 14 and record_date - start_date <= window_days
        and pm25 > threshold and (fire_set = 'above_c' or size_class not in ('D', 'E', 'F'))
    group by all
)
select year, threshold, window_days, fire_set, coalesce(sum(days), 0)::bigint as smoke_days,
    coalesce(sum(pop), 0)::bigint as exposed_pop,
    coalesce(sum(pop * days), 0)::bigint as person_days
from scenarios
left join counties using (year, threshold, window_days, fire_set)
group by all
