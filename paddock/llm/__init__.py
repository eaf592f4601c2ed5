"""Text-corpus operators: filtering, deduplication, mixing and tokenising.

Each module holds one operator as DataFrame-to-DataFrame functions;
``queries`` applies them to whole tables below a data folder.
"""
