"""Transit models that transform tap DataFrames into staged trips, marts, reports and estimates."""
