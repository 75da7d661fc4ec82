"""Models trained on the service's own tables to replace paid API calls or impute missing data.

Each learner saves its model and evaluation report to a new folder specified by the caller.
"""
