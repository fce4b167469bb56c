"""Jobs that build and update the stored tables.

Each job writes its tables to ``out_dir`` and resumes from their existing state, so it is safe to
interrupt and rerun. Without ``out_dir``, it starts from scratch in the shared workspace.
"""
