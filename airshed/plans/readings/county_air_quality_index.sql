-- uses: typed_daily, monitor_day_summary
with scales (pollutant, codes, measure, steps_per_unit, rated_from, limits) as (
    values ('pm25', ['88101', '88502'], 'mean', 10, 0, [120, 354, 554, 1504, 2504, 3504, 5004]),
        ('pm10', ['81102'], 'mean', 1, 0, [54, 154, 254, 354, 424, 504, 604]),
        ('ozone', ['44201'], '8 hours', 1000, 0, [54, 70, 85, 105, 200]),
        ('ozone', ['44201'], 'peak', 1000, 125, [1, 124, 164, 204, 404, 504, 604]),
        ('co', ['42101'], '8 hours', 10, 0, [44, 94, 124, 154, 304, 404, 504]),
        ('no2', ['42602'], 'peak', 1, 0, [53, 100, 360, 649, 1249, 1649, 2049]),
        ('so2', ['42401'], 'peak', 1, 0, [35, 75, 185, 304, 604, 804, 1004])
), concentrations as (
    select stcountyfp, record_date, parameter_code, unnest(['mean', 'peak', '8 hours']) as measure,
        unnest([value, peak, if(sample_duration = '8 HOUR', peak, null)]) as amount
    from typed_daily
    union all
    select state_code || county_code, record_date, parameter_code, unnest(['peak', '8 hours']),
        unnest([max_value, max_8h_mean])
    from monitor_day_summary
    where parameter_code in ('44201', '42101')
), readings as (
    select stcountyfp, record_date, pollutant, rated_from,
        [-1] || limits as highs, [-1, 50, 100, 150, 200, 300, 400, 500] as tops,
        least(greatest(floor(round(amount * steps_per_unit, 9)), 0), if(len(limits) < 7, limits[-1], null))
            as steps,
        least(len(list_filter(highs, lambda high: high < steps)), len(limits)) as band,
        try_cast(round(tops[band] + 1 + (steps - highs[band] - 1) * (tops[band + 1] - tops[band] - 1)
            / (highs[band + 1] - highs[band] - 1)) as int) as rating
    from concentrations
    join scales using (measure)
    where list_contains(codes, parameter_code) and amount notnull
)
select stcountyfp, record_date, max(rating) as aqi,
    first(pollutant order by rating desc, pollutant) as main_pollutant,
    count(distinct pollutant) as pollutants,
    case when aqi <= 50 then 'good' when aqi <= 100 then 'moderate'
        when aqi <= 150 then 'unhealthy_for_sensitive_groups' when aqi <= 200 then 'unhealthy'
        when aqi <= 300 then 'very_unhealthy' else 'hazardous' end as concern
from readings
where stcountyfp notnull and record_date notnull and rating notnull and steps >= rated_from
group by stcountyfp, record_date
