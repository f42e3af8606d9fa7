"""Models trained on the price table: clustering, volume forecasting, industry classification and bad tick detection."""
