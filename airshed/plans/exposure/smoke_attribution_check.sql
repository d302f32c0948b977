-- uses: county_day_exposure, daily_measurements
with flags as (
    select stcountyfp, record_date,
        case when list_has_any(list(event_type), ['Included', 'Excluded']) then 'flagged'
            when list_contains(list(event_type), 'None') then 'unflagged'
            else 'unlabelled' end as flag
    from daily_measurements
    where parameter_code in ('88101', '88502')
    group by stcountyfp, record_date
)
select stcountyfp[1:2] as state_code, year(record_date)::int as year,
    count(*) filter (flag = 'flagged' and is_smoke) as confirmed_days,
    count(*) filter (flag = 'flagged' and not is_smoke) as missed_days,
    count(*) filter (flag = 'unflagged' and is_smoke) as doubtful_days,
    count(*) filter (flag = 'unflagged' and not is_smoke) as other_days,
    count(*) filter (flag = 'unlabelled') as unlabelled_days,
    confirmed_days / nullif(confirmed_days + doubtful_days, 0) as rule_precision,
    confirmed_days / nullif(confirmed_days + missed_days, 0) as rule_recall,
    sum(if(flag = 'flagged' and not is_smoke, pop, 0))::bigint as missed_person_days,
    sum(if(flag = 'unflagged' and is_smoke, pop, 0))::bigint as doubtful_person_days
from county_day_exposure
join flags using (stcountyfp, record_date)
where is_high
group by 1, 2
