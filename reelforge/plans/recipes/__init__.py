"""Jobs for pipe-delimited recipe lines with an embedded JSON column."""
