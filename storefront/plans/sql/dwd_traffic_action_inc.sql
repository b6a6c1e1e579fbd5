-- One row per action on a page, timed by the action's own timestamp (DuckDB).
with d as (select max(dt) as day from catalog_lines),
prov as (
  select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
  from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
),
rec as (select distinct * from app_log where len(actions) > 0),
x as (select rec.*, unnest(actions) as a from rec)
select common.mid as mid_id, common.uid as user_id, prov.province_id, common.ch as channel,
       page.page_id as page_id, page.last_page_id as last_page_id, try_cast(page.during_time as bigint) as during_time,
       page.item as page_item, page.item_type as page_item_type, a.action_id as action_id, a.item as action_item,
       a.item_type as action_item_type,
       strftime(make_timestamp(a.ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id,
       strftime(make_timestamp(a.ts * 1000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as action_time, a.ts as ts
from x left join prov on prov.area_code = x.common.ar
