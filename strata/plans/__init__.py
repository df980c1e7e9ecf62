"""The sales warehouse built from the operators: silver and gold builds,
quality checks, analytics, history, change-feed jobs, estimates and the
stored warehouse with its loads, log and views."""
