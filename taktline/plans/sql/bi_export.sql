-- uses: vw_unit_summary, vw_station_performance, vw_defect_pareto, vw_cost_breakdown, vw_oee_daily
-- uses: labor_time_report, cost_report, cost_monthly_trend, defect_report, defect_trend_monthly
-- uses: oee_line_monthly
SELECT dataset,
       if(starts_with(dataset, 'vw_'), 'view', 'report') AS kind,
       if(n_rows IS NULL, 'skipped', 'exported') AS status,
       n_rows
FROM (SELECT 'vw_unit_summary' AS dataset, count(*) AS n_rows FROM vw_unit_summary
      UNION ALL SELECT 'vw_station_performance', count(*) FROM vw_station_performance
      UNION ALL SELECT 'vw_defect_pareto', count(*) FROM vw_defect_pareto
      UNION ALL SELECT 'vw_cost_breakdown', count(*) FROM vw_cost_breakdown
      UNION ALL SELECT 'vw_oee_daily', count(*) FROM vw_oee_daily
      UNION ALL SELECT 'labor_time_station_summary', count(*) FROM labor_time_report
      UNION ALL SELECT 'cost_by_model_trim', count(*) FROM cost_report
      UNION ALL SELECT 'cost_monthly_trend', count(*) FROM cost_monthly_trend
      UNION ALL SELECT 'defect_pareto_by_part', count(*) FROM defect_report
      UNION ALL SELECT 'defect_trend_monthly', count(*) FROM defect_trend_monthly
      UNION ALL SELECT 'oee_line_monthly', count(*) FROM oee_line_monthly
      UNION ALL SELECT 'defect_feature_importance', NULL
      UNION ALL SELECT 'high_risk_combinations', NULL)
