-- uses: typed_hourly
select stcountyfp, sample_time - to_hours(hour(sample_time) % 6 + back) as window_start,
    count(*) as samples, round(avg(value), 9) as mean_pm25, max(value) as max_pm25,
    mean_pm25 > 35 as is_high
from typed_hourly, unnest([0, 6, 12, 18]) starts(back)
where parameter_code in ('88101', '88502')
    and stcountyfp notnull and sample_time notnull and value notnull
group by stcountyfp, window_start
