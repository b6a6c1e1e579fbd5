-- Traffic by channel over 1, 7 and 30 days, from sessions of page views (DuckDB).
with d as (select max(dt) as day from catalog_lines),
rec as (select distinct * from app_log where page is not null and ts is not null),
v as (
  select common.mid as mid_id, common.ch as channel, common.ba as brand, common.md as model,
         common.os as operate_system, common.vc as version_code, page.page_id as page_id,
         page.last_page_id as last_page_id, ts, strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id,
         try_cast(page.during_time as bigint) as during_time
  from rec
),
s as (
  select *, max(case when last_page_id is null then ts end) over (
           partition by mid_id, date_id order by ts, page_id
           range between unbounded preceding and current row) as open_ts
  from v
),
sess as (
  select mid_id || '-' || cast(open_ts as varchar) as session_id, mid_id, brand, model, operate_system,
         version_code, channel, date_id as dt, sum(during_time) as during_time_1d, count(*) as page_count_1d
  from s group by all
),
h as (
  select n as recent_days, sess.* from sess, d, (values (1), (7), (30)) t(n)
  where dt <= d.day and dt >= strftime(cast(d.day as date) - (n - 1) * interval 1 day, '%Y-%m-%d')
)
select (select day from d) as dt, recent_days, channel, count(distinct mid_id) as uv_count,
       cast(trunc(sum(during_time_1d) / count(during_time_1d) / 1000) as bigint) as avg_duration_sec,
       cast(trunc(sum(page_count_1d) / count(page_count_1d)) as bigint) as avg_page_count,
       count(*) as sv_count,
       cast(cast((200 * count(*) filter (where page_count_1d = 1) + count(*)) // (2 * count(*)) as decimal(18,0)) * 0.01 as decimal(16,2)) as bounce_rate
from h group by recent_days, channel
