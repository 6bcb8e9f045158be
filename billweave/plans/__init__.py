"""The billing model as lazy DataFrames: staging, quarantine, the revenue base and the three marts."""
