-- uses: hourly_county_rollup
select * from hourly_county_rollup
