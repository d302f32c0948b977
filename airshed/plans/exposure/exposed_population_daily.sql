-- uses: county_day_exposure
with dates as (
    select record_date, sum(pop)::bigint as monitored_pop,
        count(*) filter (is_smoke) as exposed_counties,
        sum(if(is_smoke, pop, 0))::bigint as exposed_pop
    from county_day_exposure
    group by all
), latest_smoke as (
    select d.record_date, stcountyfp, pop, max(e.record_date) as latest
    from dates d
    join county_day_exposure e on e.is_smoke and e.record_date <= d.record_date
    group by all
)
select dates.*, sum(if(latest >= record_date - 6, pop, 0))::bigint as week_exposed_pop,
    sum(if(year(latest) = year(record_date), pop, 0))::bigint as year_exposed_pop
from dates
left join latest_smoke using (record_date)
group by all
