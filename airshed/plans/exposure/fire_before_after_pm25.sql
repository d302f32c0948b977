-- uses: pm25_county_day, county_fires
with pairs as (
    select fod_id, f.stcountyfp, start_date, pm25, (record_date - start_date)::int as lag
    from county_fires f
    left join pm25_county_day d
        on d.stcountyfp = f.stcountyfp and record_date - start_date between -7 and 7
    where start_date notnull
)
select fod_id, stcountyfp, start_date,
    count(*) filter (lag < 0) as before_days, count(*) filter (lag >= 0) as after_days,
    avg(pm25) filter (lag < 0) as before_pm25, avg(pm25) filter (lag >= 0) as after_pm25,
    max(pm25) filter (lag >= 0) as peak_pm25,
    first(lag order by pm25 desc, lag) filter (lag >= 0) as peak_lag
from pairs
group by all
