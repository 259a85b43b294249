"""DataFrame → DataFrame operators: cleaning, ranking, RFM, marts, quality, history, reports."""
