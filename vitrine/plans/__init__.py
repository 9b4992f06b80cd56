"""Plans: layer jobs, the full and resumable refresh, exports, and runnable jobs.

Runnable jobs (``vitrine.plans.jobs``) take a session and the folder holding
the source tables, run one piece of the shop's data work end to end and
return its result as a DataFrame.
"""
