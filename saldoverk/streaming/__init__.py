"""Streaming reports that update incrementally as rows arrive.

Late data can never be dropped in bookkeeping: entries can be backdated by years, and an extract may
redeliver any old row. These streams therefore use no watermarks. Each stores its checkpoint next to its
output and resumes from it without data loss or duplicates.
"""
