-- The legends of the five map layers.
WITH colored (layer, color) AS (
    SELECT 'ads_choropleth', if(missing, 'white', 'gradient') FROM ads_choropleth
    UNION ALL SELECT 'title_choropleth', color FROM title_choropleth
    UNION ALL SELECT layer, ifnull(short_color, 'none') FROM marker_colors
)
SELECT layer, color, count(*) AS features FROM colored GROUP BY ALL
