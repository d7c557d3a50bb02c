"""DataFrame-to-DataFrame transformations that implement the logic of all jobs.

Catalogue
    ``sheets`` and ``cleaning`` load and clean rows, and ``versions`` tracks changes over time.
    ``profiles``, ``sketches``, ``duplicates``, ``language`` and ``quality`` profile the data, and
    ``conformance`` standardises it towards the master data format.
Text similarity
    ``tfidf`` builds vectors, which are joined through the inverted index in ``postings``.
    ``similarity`` finds all similar pairs and ``nearest`` the nearest neighbours; ``kernels``
    contains their per-task numeric routines. ``clustering``, ``components`` and ``group_index``
    build clusters. ``matching`` and ``classifier`` suggest product codes.
Master data
    ``templates`` and ``dictionary`` define what is expected for each code, ``loading`` inserts
    into the master tables, ``constraints`` and ``materials`` validate them, and ``history`` logs
    the runs.
General
    ``joins`` and ``ordering`` join, select and number rows without task skew from hot keys.
"""
