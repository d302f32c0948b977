-- uses: fire_days, pm25_county_day, pm25_county_interpolation
with counties as (
    select stcountyfp, year(record_date)::int as year, coalesce(pop, 0) as residents,
        count(*) filter (is_high) as measured,
        count(*) filter (is_high or round(pm25_estimate, 9) > 35) as smoky,
        count(*) filter (pm25 isnull and pm25_estimate isnull) as blind
    from fire_days
    left join pm25_county_day using (stcountyfp, record_date)
    left join pm25_county_interpolation using (stcountyfp, record_date)
    left join county_population using (stcountyfp)
    group by all
)
select year,
    sum(if(measured > 0, residents, 0))::bigint as measured_exposed_pop,
    sum(if(smoky > 0, residents, 0))::bigint as exposed_pop,
    sum(measured * residents)::bigint as measured_person_days,
    sum(smoky * residents)::bigint as person_days,
    sum(blind * residents)::bigint as blind_person_days
from counties
group by year
