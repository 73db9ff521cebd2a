"""hrlake: recruiting and workforce analytics as Spark DataFrame jobs.

Raw exports of an applicant tracking system, an HR system and a finance
headcount plan are cleaned (silver), modelled as a star schema (gold) and
turned into funnel, channel, stage, offer, plan and attrition reports and a
scenario headcount forecast.
"""

__version__ = "0.1.0"
