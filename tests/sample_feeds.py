"""Two small sample feed deliveries without line numbers. All names, addresses and password hashes are synthetic."""

from tallyhouse.model.feeds import FEEDS

FIRST_DELIVERY = {
    "feed_users": """
ada@lab.test,made-up-1,buyer,"Ada, Jr.",Tide Lab,100.00,2026-11-01 00:00:00+00
 bo@solo.test ,made-up-2,buyer,Bo,"",0.00,2026-11-02 00:00:00+00
cy@farm.test,made-up-3,provider,Cy,Rack Farm,0.00,2026-11-03 00:00:00+00
dee@lab.test,made-up-4,guest,Dee,,0.00,2026-11-04 00:00:00+00""",
    "feed_nodes": """
n1,cy@farm.test,busy,2026-11-05 00:00:00+00,16,64.00,Kelvix RTX A1000,8.00,500.00,1.50,2.00,0.01
n2,cy@farm.test,online,2026-11-05 00:00:00+00,64,64.00,"",,500.00,0.50,0.00,0.01""",
    "feed_tasks": """
t1,ada@lab.test,completed,2026-12-31 23:00:00+00,30.00,SU2,"{""steps"":6e2,""mach"":0.70}",su2:1,40.00
t2,ada@lab.test,completed,2026-12-31 23:30:00+00,5.00,SU2,"{ ""mach"": 0.70, ""steps"": 600 }",su2:1,150.00
t3,bo@solo.test,created,2027-01-02 09:00:00+00,0.00,Molvyx,"{""licence"":null}",molvyx:2,10.00
t4,dee@lab.test,created,2027-01-02 09:00:00+00,0.00,SU2,{},su2:1,10.00""",
    "feed_jobs": """
j1,t1,n1,completed,0,2026-12-31 23:00:00+00,2026-12-31 23:10:00+00,2027-01-01 00:40:00+00,o/1,c1,valid,,4.00,6.00,10.00
j2,t1,n1,completed,1,2026-12-31 23:00:00+00,2027-01-01 01:00:00+00,2027-01-01 01:00:20+00,o/2,c2,valid,,8.00,12.00,20.00
j3,t2,n2,failed,0,2026-12-31 23:30:00+00,2026-12-31 23:31:00+00,2026-12-31 23:32:00+00,,,invalid,diverged,5.00,,5.00
j4,t3,,queued,0,2027-01-02 09:00:00+00,,,,,unsure,,,,
j5,t4,,queued,0,2027-01-02 09:00:00+00,,,,,,,,,""",
    "feed_operations": """
job_metric,,j1,,,,,70.00,80.00,10.00,2026-12-31 23:20:00+00,
job_metric,,j1,,,,,70.01,90.00,20.00,2027-01-01 00:20:00+00,
job_log,1,j1,,,,,,,,2026-12-31 23:10:00+00,first try
job_log,001,j1,,,,,,,,2026-12-31 23:11:00+00,started
job_log,1,j5,,,,,,,,2027-01-02 09:00:00+00,queued
transaction,x1,,ada@lab.test,,debit,30.00,,,,2027-01-01 02:00:00+00,
transaction,x2,,ada@lab.test,,debit,5.00,,,,2027-01-01 03:00:00+00,
payout,x1,,,cy@farm.test,pending,28.00,,,,2027-01-02 00:00:00+00,
heartbeat,,,,,,,,,,,""",
}

SECOND_DELIVERY = {
    "feed_users": """
ada@lab.test,made-up-1,buyer,"Ada, Jr.",Wave Lab,100.00,2026-11-01 00:00:00+00""",
    "feed_tasks": """
t3,bo@solo.test,running,2027-01-02 09:00:00+00,0.00,Molvyx,"{""licence"":null}",molvyx:2,10.00""",
    "feed_operations": """
payout,x1,,,cy@farm.test,paid,28.00,,,,2027-01-02 00:00:00+00,
transaction,x3,,ada@lab.test,,credit,50.00,,,,2027-01-09 00:00:00+00,""",
}


def write_delivery(csv_by_feed, output_dir):
    """Write a delivery as one CSV file per feed, each with a header row, and return the directory path."""
    output_dir.mkdir(parents=True)
    for name, feed in FEEDS.items():
        (output_dir / f"{name}.csv").write_text(
            ",".join(feed.attributes) + csv_by_feed.get(name, "")
        )
    return str(output_dir)
