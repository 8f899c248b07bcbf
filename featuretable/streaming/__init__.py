"""Incrementally update stored tables as new rows and files arrive.

The streams run the same transformations as the batch jobs. They use no watermark, because a row may arrive years late
and must still be counted; their state is bounded by the number of facilities, measures and days instead.
"""
