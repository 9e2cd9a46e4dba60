"""Business logic: data cleaning, audits, reports and the jobs that persist them."""
