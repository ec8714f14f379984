"""What jobs need from the cluster: a session, its file system, shared scratch space and job threads."""
