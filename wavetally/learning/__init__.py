"""Machine learning jobs for salaries, roles, segmentation, recommendations and mapping a new wave.

Predictive models are trained on 80% of respondents and evaluated on the remaining 20%.
"""
