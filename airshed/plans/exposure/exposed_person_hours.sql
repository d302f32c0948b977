-- uses: pm25_samples, fire_days
with hours as (
    select stcountyfp, sample_time, sample_time::date as record_date,
        round(avg(sample_value), 9) as pm25
    from pm25_samples
    group by all
)
select stcountyfp, year(sample_time)::int as year, count(*) as measured_hours,
    count(*) filter (pm25 > 35) as high_hours,
    count(f.record_date) filter (pm25 > 35) as smoke_hours,
    smoke_hours * coalesce(max(pop), 0) as person_hours,
    max(pm25) filter (pm25 > 35 and f.record_date notnull) as peak_smoke_pm25
from hours
left join fire_days f using (stcountyfp, record_date)
left join county_population using (stcountyfp)
group by stcountyfp, year(sample_time)
