"""Sentences with PII spans annotated in guillemets. All values and credentials are synthetic test data."""

ANNOTATED_PII_TEXT = """\
You can reach Dana on her mobile at «202-555-0147» most evenings.
Fax the signed form to «(312) 555-0199» before Friday.
Our Leeds office answers on «0113 496 0788» during the week.
Rufen Sie uns an, Telefon «030/5550123», oder kommen Sie vorbei.
If the gate is locked, call «5550172» and wait.
Send questions to «m.okafor(at)example.org» and not to the list.
I am «priya dot n at example dot net», please write soon.
The organiser is «zoë.lambert@example.fr», who has the keys.
Please wire the deposit to IBAN «GB00 TEST 6016 1331 9268 19» by Monday.
The refund went back to account «40127755» this morning.
He read out the card as «5500-0000-0000-0005», one digit off.
Her passport «X4417802» runs out in June.
The form asks for a social security number, so I put «900-12-3456».
The laptop with MAC «3c:22:fb:09:7a:e1» joined the guest network.
Requests kept coming from «2001:db8::8a2e:370:7334» all night.
They blocked «203[.]0[.]113[.]77» at the firewall.
password: «hunter2secret»
The wifi password is «Blue7Heron», all one word.
Set DB_PASSWORD=«s3cr3t_pw_99» in the environment file.
Authorization: Bearer «eyJ0ZXN0IjoxfQ9xK2mPq7LwZr4Tn8Vb»
api key = "«0a1b2c3d4e5f60718293a4b5c6d7e8f9»"
Write to «lee@example.com» or ring «+44 20 7946 0018».
The meeting moved from 2024-11-05 to 12.11.2024 at 14:30:00.
Invoice 20240117 comes to 1 480 000 yen before tax.
The second edition has ISBN 978-3-16-148410-0 on its back.
We upgraded from version 10.4.2 to build 19045.3803 overnight.
The fix is in commit 4e1243bd22c66e76c2ba9eddc1f91394e57f9f83 on the main branch.
Your parcel has tracking number 9400111899223197.
The census counted 8336817 residents in 2019.
Pi begins 3.14159265 and never repeats.
The war of 1914-1918 is covered on pages 212-245.
The log shows timestamp 1712345678 for the first event.
A password is required, and the key is missing.
The winning numbers were 04 18 23 37 and nobody claimed them.
Install left-pad@1.3.0 and run it again.
The counter stood at 7305118264409153 when it stopped.
""".splitlines()
