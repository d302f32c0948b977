-- The county days of both cadences.
-- uses: rollup_input
select cadence, category, pcode, record_date, stcountyfp,
    min(state_code) as state_code, min(county_code) as county_code,
    min(state_name) as state_long, min(county_name) as county,
    count(distinct site_num) as site_count,
    avg(distinct lat)::float as latitude, avg(distinct lon)::float as longitude,
    avg(mean_value) as mean, max(max_value) as max, count(*) as rec_count,
    count(*) filter (landed_at < '2019-10-01') as early_rows
from rollup_input
group by all
