-- Page-to-page hops by step position within sessions over 1, 7 and 30 days (DuckDB).
with d as (select max(dt) as day from catalog_lines),
rec as (select distinct * from app_log where page is not null and ts is not null),
v as (
  select common.mid as mid_id, page.page_id as page_id, page.last_page_id as last_page_id, ts,
         strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id
  from rec
),
s as (
  select *, mid_id || '-' || cast(max(case when last_page_id is null then ts end) over (
           partition by mid_id, date_id order by ts, page_id
           range between unbounded preceding and current row) as varchar) as session_id
  from v
),
p as (
  select date_id,
         row_number() over w as step, page_id,
         lead(page_id) over w as next_page,
         count(*) over (partition by date_id, mid_id, session_id) as n
  from s window w as (partition by date_id, mid_id, session_id order by ts, page_id)
),
hops as (
  select date_id, 'step-' || step || ':' || page_id as source,
         case when step < n then 'step-' || (step + 1) || ':' || next_page else 'null' end as target
  from p
)
select (select day from d) as dt, n as recent_days, source, target, count(*) as path_count
from hops, d, (values (1), (7), (30)) t(n)
where date_id <= d.day and date_id >= strftime(cast(d.day as date) - (n - 1) * interval 1 day, '%Y-%m-%d')
group by n, source, target
