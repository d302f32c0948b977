-- uses: pm25_samples, fire_days
select state_code, f.record_date notnull as after_fire, hour(sample_time)::int as hour_of_day,
    count(*) as samples, avg(sample_value) as mean_pm25, median(sample_value) as median_pm25,
    avg((sample_value > 35)::int) as high_share
from pm25_samples s
left join fire_days f on f.stcountyfp = s.stcountyfp and f.record_date = sample_time::date
group by all
