-- uses: smoke_excess_pm25
with age_groups as (
    select stcountyfp, year, age_from, max(deaths) as deaths
    from county_deaths
    where deaths >= 0
    group by all
), recorded as (
    select stcountyfp, year, sum(deaths) as yearly from age_groups group by all having count(*) = 6
)
select stcountyfp[1:2] as state_code, year,
    count(excess_pm25) as rated_days, count(*) - count(excess_pm25) as unrated_days,
    coalesce(sum(excess_dose), 0) as excess_dose,
    coalesce(sum(coalesce(yearly, pop * 0.0087) / 365.25 * (1 - 1 / 1.0065 ** (excess_pm25 / 10))), 0)
        as deaths
from (select *, year(record_date)::int as year from smoke_excess_pm25)
left join county_population using (stcountyfp)
left join recorded using (stcountyfp, year)
group by all
