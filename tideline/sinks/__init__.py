"""Writers: labelled tables, message queues, key-value stores, search
indexes, relational tables and user row writers.

Each connector is split into a payload DataFrame (built by the jobs) and a
thin writer. Writers that talk to a service take a client factory and open
one client per partition, so connections are reused for a whole task and
requests are batched.
"""
