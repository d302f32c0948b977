-- uses: county_day_exposure
with old_days as (
    select stcountyfp, record_date, round(avg(value), 9) as pm25
    from daily_measurements
    where parameter_code in ('88101', '88502') and landed_at < '2019-10-01'
    group by all
), published as (
    select d.*, count(fod_id) as fires, pm25 > 35 and fires > 0 as is_smoke
    from old_days d
    left join (from county_fires join wildfires using (fod_id) where reported_at < '2019-10-01') f
        on f.stcountyfp = d.stcountyfp and record_date - start_date between 0 and 7
    group by d.stcountyfp, record_date, pm25
)
select stcountyfp, record_date,
    case when o.is_smoke is not true then 'added' when not n.is_smoke then 'removed'
        when o.fires != n.fires or abs(o.pm25 - n.pm25) > 0.000001 then 'revised'
        else 'unchanged' end as change_kind,
    o.pm25 as old_pm25, n.pm25 as new_pm25, o.fires as old_fires, n.fires as new_fires
from county_day_exposure n
left join published o using (stcountyfp, record_date)
where record_date < '2019-10-01' and (o.is_smoke or n.is_smoke)
