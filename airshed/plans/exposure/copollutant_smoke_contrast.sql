-- uses: county_day_exposure
with levels as (
    select parameter_code, stcountyfp, record_date, avg(value) as level
    from daily_measurements
    where parameter_code not in ('88101', '88502', '70202')
    group by all
), kinds as (
    select parameter_code,
        case when is_smoke then 'smoke' when is_high then 'other_high'
            when fires > 0 then 'fire_only' else 'clear' end as day_kind,
        count(*) as county_days, avg(level) as mean_level
    from levels
    join county_day_exposure using (stcountyfp, record_date)
    group by all
)
select k.*, k.mean_level / nullif(clear.mean_level, 0) as ratio_to_clear
from kinds k
left join kinds clear on clear.parameter_code = k.parameter_code and clear.day_kind = 'clear'
