-- uses: nearby_fires, county_wind_daily
with angles as (
    select *, abs(bearing - wind_direction) % 360 as turn
    from nearby_fires
    left join county_wind_daily using (stcountyfp, record_date)
)
select stcountyfp, record_date, count(*) as fires, wind_direction,
    case when wind_direction notnull
        then count(*) filter (km < 1 or least(turn, 360 - turn) <= 45) end as upwind_fires,
    case when wind_direction is null then 'no_wind' when upwind_fires > 0 then 'downwind'
        else 'not_downwind' end as verdict,
    pop
from angles
group by stcountyfp, record_date, wind_direction, pop
