"""Generic DataFrame operators: cleansing, windows, joins, quality rules,
change feeds.  They take column names and know nothing about the sales model."""
