-- uses: pm25_county_day, fire_days
with counties as (
    select stcountyfp, year(record_date)::int as year, coalesce(pop, 0) as pop,
        count(*) as days, count(*) - count(pm25) as blind
    from fire_days
    left join pm25_county_day using (stcountyfp, record_date)
    left join county_population using (stcountyfp)
    group by all
)
select stcountyfp[1:2] as state_code, year, sum(days)::bigint as fire_days,
    sum(blind)::bigint as blind_days, sum(blind * pop)::bigint as blind_person_days,
    count(*) filter (blind = days) as blind_counties,
    sum(if(blind = days, pop, 0))::bigint as blind_pop
from counties
group by all
