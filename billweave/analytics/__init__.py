"""Analytics built on the billing model: retention, collections, lifecycles, breakdowns and projections."""
