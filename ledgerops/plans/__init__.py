"""Models, marts, KPIs, reports and controls, as functions of DataFrames."""
