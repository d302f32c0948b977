-- uses: daily_measurements
select stcountyfp, record_date, round(avg(value), 9) as pm25, pm25 > 35 as is_high,
    count(distinct site_num) as site_count, count(*) as rec_count
from daily_measurements
where parameter_code in ('88101', '88502')
group by stcountyfp, record_date
