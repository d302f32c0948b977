-- uses: daily_measurements
select stcountyfp, record_date,
    round(avg(value) filter (parameter_code in ('88101', '88502')), 9) as pm25,
    round(avg(value) filter (parameter_code = '81102'), 9) as pm10,
    round(avg(value) filter (parameter_code = '44201'), 9) as ozone,
    round(avg(value) filter (parameter_code = '42101'), 9) as co,
    round(avg(value) filter (parameter_code = '42602'), 9) as no2,
    round(avg(value) filter (parameter_code = '42401'), 9) as so2,
    round(avg(value) filter (parameter_code = '70101'), 9) as temperature,
    round(avg(value) filter (parameter_code = '70201'), 9) as wind_speed,
    round(avg(value) filter (parameter_code = '70301'), 9) as pressure,
    round(avg(value) filter (parameter_code = '70401'), 9) as humidity
from daily_measurements
group by all
having coalesce(pm25, pm10, ozone, co, no2, so2, temperature, wind_speed, pressure, humidity)
    is not null
