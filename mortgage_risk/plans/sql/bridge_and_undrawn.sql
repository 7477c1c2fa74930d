FROM volume_development QUALIFY report_date = max(report_date) OVER ()
