-- One row per impression, timed by the record's timestamp (DuckDB).
with d as (select max(dt) as day from catalog_lines),
prov as (
  select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
  from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
),
rec as (select distinct * from app_log where len(displays) > 0 and ts is not null),
x as (select rec.*, unnest(displays) as e from rec)
select common.mid as mid_id, common.uid as user_id, prov.province_id, common.ch as channel,
       page.page_id as page_id, page.last_page_id as last_page_id, page.item as page_item,
       page.item_type as page_item_type, e.display_type as display_type, e.item as display_item,
       e.item_type as display_item_type, try_cast(e."order" as bigint) as display_order,
       try_cast(e.pos_id as bigint) as display_pos_id,
       strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id, strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as display_time, ts
from x left join prov on prov.area_code = x.common.ar
