"""DataFrame -> DataFrame building blocks: cleaning, profiling, sales KPIs, RFM,
retention, churn, market baskets and series forecasting."""
