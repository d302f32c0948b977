-- uses: county_fires, daily_measurements
select fod_id, stcountyfp, start_date, min(record_date) as first_high_date,
    count(distinct record_date) as high_days, max(value) as peak_pm25
from county_fires
join daily_measurements using (stcountyfp)
where parameter_code in ('88101', '88502') and value > 35
    and record_date - start_date between 0 and 7
group by all
