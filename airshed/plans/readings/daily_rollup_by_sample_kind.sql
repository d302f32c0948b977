-- uses: rollup_input
select category, pcode, record_date, stcountyfp, sample_duration, event_type,
    count(distinct site_num) as site_count,
    avg(distinct lat)::float as latitude, avg(distinct lon)::float as longitude,
    avg(mean_value) as mean, max(max_value) as max, count(*) as rec_count
from rollup_input
where cadence = 'daily'
group by all
