-- uses: judged_readings
select cadence, category, verdict, count(*) as row_count, count(distinct source_file) as file_count
from judged_readings
group by all
