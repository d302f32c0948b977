-- uses: county_day_exposure
with anchored as (
    select *,
        record_date - (row_number() over (partition by stcountyfp order by record_date))::int
            as anchor
    from county_day_exposure
    where is_high
)
select stcountyfp, min(record_date) as first_date, max(record_date) as last_date,
    count(*) as high_days, count(*) filter (is_smoke) as smoke_days,
    avg(pm25) as mean_pm25, max(pm25) as peak_pm25,
    first(record_date order by pm25 desc, record_date) as peak_date,
    count(*) * max(pop) as person_days
from anchored
group by stcountyfp, anchor
having smoke_days > 0
