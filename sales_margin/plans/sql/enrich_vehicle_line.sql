SELECT s.*, brand, platform, nameplate_display, nameplate_code IS NOT NULL AS mapped
FROM transform_job s
LEFT JOIN (
  SELECT * FROM vehicle_lines
  QUALIFY row_number() OVER (
    PARTITION BY nameplate_code
    ORDER BY brand NULLS LAST, platform NULLS LAST, nameplate_display NULLS LAST
  ) = 1
) ON model_code = nameplate_code
