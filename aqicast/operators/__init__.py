"""DataFrame-to-DataFrame steps that the jobs in aqicast.plans compose."""
